SELECT p.user_id, p.event_id AS purchase_id, v.event_id AS view_id,
       epoch_us(p.ts) - epoch_us(v.ts) AS lag_micros
FROM events p JOIN events v ON v.user_id = p.user_id AND v.ts <= p.ts
WHERE p.event_type = 'purchase' AND v.event_type = 'view'
QUALIFY v.ts = max(v.ts) OVER (PARTITION BY p.user_id, p.ts)
