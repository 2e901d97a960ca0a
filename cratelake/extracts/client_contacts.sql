-- The contact columns of every client row.
SELECT last_name, first_name, email, phone_number, client_id FROM raw_clients
