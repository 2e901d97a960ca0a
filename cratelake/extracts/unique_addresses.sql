-- The least row of each owner and address id, nulls being least at every depth.
SELECT * FROM raw_addresses
QUALIFY row_number() OVER (
    PARTITION BY client_id, address_id
    ORDER BY neighborhood NULLS FIRST,
             [(angle IS NOT NULL, angle) FOR angle IN coordinates] NULLS FIRST,
             road NULLS FIRST, house_number NULLS FIRST, suburb NULLS FIRST,
             city_district NULLS FIRST, state NULLS FIRST, postcode NULLS FIRST,
             country NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST
) = 1
