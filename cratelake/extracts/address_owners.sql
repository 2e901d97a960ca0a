-- Every address with each row of its owner, or with nulls.
SELECT a.client_id, c.last_name, c.status, a.address_id, a.postcode
FROM raw_clients c RIGHT JOIN raw_addresses a ON a.client_id = c.client_id
