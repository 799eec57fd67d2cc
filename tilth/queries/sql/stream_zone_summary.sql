-- uses: zones
FROM zones
