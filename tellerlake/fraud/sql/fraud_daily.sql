-- uses: all_alerts
SELECT fraud_dt, fraud_type, count(*) AS fraud_cnt FROM all_alerts GROUP BY ALL
