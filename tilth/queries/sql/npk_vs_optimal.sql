-- uses: profiles
SELECT crop_type, count(*) AS tests,
       avg(nullif(n::VARCHAR, 'nan')::DOUBLE) AS actual_n, avg(n_avg) AS ideal_n,
       avg(nullif(p::VARCHAR, 'nan')::DOUBLE) AS actual_p, avg(p_avg) AS ideal_p,
       avg(nullif(k::VARCHAR, 'nan')::DOUBLE) AS actual_k, avg(k_avg) AS ideal_k
FROM soil_tests
JOIN profiles USING (crop_type, region_id)
GROUP BY ALL
