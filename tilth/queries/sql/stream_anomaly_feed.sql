-- uses: anomalies
FROM anomalies
