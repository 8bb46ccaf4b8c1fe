"""DuckDB SQL stating the features of transfers, over the raw tables."""

TRANSFER_FEATURES = """
WITH made AS (
  SELECT DISTINCT transaction_id, client_id, country_to, trans_time_created AS t, trans_amount_rubles AS rubles
  FROM transaction_extended
), changes AS (
  SELECT client_id, date_added_personal_info AS added FROM client_personalinfo
  UNION ALL SELECT client_id, date_added_client_identify_document FROM client_identify_document
  UNION ALL SELECT client_id, date_added_client_address FROM client_address
  UNION ALL SELECT client_id, date_added_client_card FROM client_cards
), changed AS (
  SELECT transaction_id, max(added) AS added FROM made JOIN changes USING (client_id) WHERE added <= t GROUP BY ALL
)
SELECT transaction_id, m.client_id, t,
       count(*) OVER day, CAST(coalesce(sum(rubles) OVER day, 0) AS BIGINT),
       count(*) OVER month, CAST(coalesce(sum(rubles) OVER month, 0) AS BIGINT),
       rubles / nullif(avg(rubles) OVER before, 0),
       t = min(t) OVER (PARTITION BY m.client_id, country_to),
       (epoch_us(t) - epoch_us(max(t) OVER before)) / 1e6,
       (epoch_us(t) - epoch_us(date_created)) / 1e6,
       (epoch_us(t) - epoch_us(added)) / 1e6
FROM made m LEFT JOIN changed USING (transaction_id) LEFT JOIN bank_clients b ON b.client_id = m.client_id
WINDOW day AS (PARTITION BY m.client_id ORDER BY t RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month AS (PARTITION BY m.client_id ORDER BY t RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       before AS (PARTITION BY m.client_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
