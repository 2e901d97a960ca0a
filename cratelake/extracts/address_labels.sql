-- The label lines of every address as one struct.
SELECT address_id,
       {'street': road, 'number': house_number, 'postcode': postcode, 'region': state} AS label
FROM raw_addresses
