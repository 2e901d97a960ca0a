-- Every client row with a constant origin.
SELECT *, 'shop' AS origin FROM raw_clients
