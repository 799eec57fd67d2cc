-- uses: profiles
SELECT crop_type, count(*) AS regions FROM profiles GROUP BY ALL ORDER BY ALL
