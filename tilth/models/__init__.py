"""Models of crops, yields and farm conditions. All use distributed training without downsampling."""
