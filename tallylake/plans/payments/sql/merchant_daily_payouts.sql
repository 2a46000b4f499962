-- Rebuilds each day's state in full and pays off the debt day by day, which the job avoids.
WITH RECURSIVE versions AS (
    SELECT *, DATE '-infinity' AS dt FROM transaction_state
    UNION ALL BY NAME
    SELECT * EXCLUDE (superseded_events) FROM ($latest_event_per_day)
), days AS (
    SELECT dt FROM versions UNION SELECT DATE '-infinity'
), states AS (
    SELECT d.dt, v.merchant_id, $payout AS payout
    FROM days AS d JOIN versions AS v ON v.dt <= d.dt
    QUALIFY row_number() OVER (PARTITION BY d.dt, transaction_id ORDER BY v.dt DESC) = 1
), changes AS (
    SELECT merchant_id, dt, sum(payout) - lag(sum(payout)) OVER (PARTITION BY merchant_id ORDER BY dt) AS change
    FROM (FROM states UNION ALL SELECT dt, merchant_id, 0 FROM days, (SELECT DISTINCT merchant_id FROM versions))
    GROUP BY merchant_id, dt
), steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY dt) AS step FROM changes WHERE change <> 0
), ledger AS (
    SELECT *, greatest(change, 0) AS paid, greatest(-change, 0) AS debt FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, greatest(s.change - l.debt, 0), greatest(l.debt - s.change, 0)
    FROM ledger AS l JOIN steps AS s ON s.merchant_id IS NOT DISTINCT FROM l.merchant_id AND s.step = l.step + 1
)
SELECT merchant_id, dt, change::DOUBLE AS payout_change, paid::DOUBLE AS paid_amount, debt::DOUBLE AS carried_debt
FROM ledger
