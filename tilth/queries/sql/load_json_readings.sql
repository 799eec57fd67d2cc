-- uses: delivered
FROM delivered
