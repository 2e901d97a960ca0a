-- Active client records and the addresses sent within the next hour, if both came within a day.
SELECT DISTINCT c.seq AS client_seq, a.seq AS address_seq, c.client_id, a.address_id,
       c.sent_at AS client_sent_at, a.sent_at AS address_sent_at
FROM client_feed c JOIN address_feed a
    ON a.client_id = c.client_id AND a.sent_at BETWEEN c.sent_at AND c.sent_at + INTERVAL 1 HOUR
WHERE c.status = 'active'
  AND c.arrived_at <= c.sent_at + INTERVAL 24 HOUR
  AND a.arrived_at <= a.sent_at + INTERVAL 24 HOUR
