WITH pinned AS (SELECT merchant_id, count(*) AS n, sum($payout) AS net FROM ($pinned_state) GROUP BY 1),
refreshed AS (SELECT merchant_id, count(*) AS n, sum($payout) AS net FROM ($newest_state) GROUP BY 1)
SELECT coalesce(p.merchant_id, r.merchant_id) AS merchant_id,
       coalesce(p.n, 0) AS pinned_transactions, coalesce(r.n, 0) AS refreshed_transactions,
       coalesce(p.net, 0)::DOUBLE AS pinned_payout, coalesce(r.net, 0)::DOUBLE AS refreshed_payout,
       (coalesce(r.net, 0) - coalesce(p.net, 0))::DOUBLE AS payout_change
FROM pinned AS p FULL JOIN refreshed AS r ON p.merchant_id IS NOT DISTINCT FROM r.merchant_id
