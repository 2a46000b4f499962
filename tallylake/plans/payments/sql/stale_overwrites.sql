WITH applied AS (SELECT *, $payout AS payout FROM ($applied_deliveries)),
newest AS (SELECT *, $payout AS payout FROM ($newest_deliveries))
SELECT transaction_id, a.event_id AS applied_event_id, a.status AS applied_status,
       n.event_id AS newest_event_id, n.status AS newest_status, (a.payout - n.payout)::DOUBLE AS payout_error
FROM applied AS a JOIN newest AS n USING (transaction_id)
WHERE a.event_id <> n.event_id
