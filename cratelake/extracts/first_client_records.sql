-- The first feed record of each client id, null included.
SELECT client_id, min(seq) AS seq, first(email ORDER BY seq) AS email,
       first(status ORDER BY seq) AS status
FROM client_feed
GROUP BY client_id
