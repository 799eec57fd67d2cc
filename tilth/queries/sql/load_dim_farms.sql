-- uses: new_farms
FROM new_farms
