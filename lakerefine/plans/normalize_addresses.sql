-- Upper-cased, stripped addresses with street words abbreviated in order.
SELECT id, address, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(upper(address), '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]+$', '', 'g'), ' STREET', ' ST'), ' AVENUE', ' AVE'), ' ROAD', ' RD'), ' BOULEVARD', ' BLVD'), ' DRIVE', ' DR'), ' LANE', ' LN'), ' COURT', ' CT'), ' PLACE', ' PL'), ' APARTMENT', ' APT'), ' SUITE', ' STE'), ' UNIT', ' UNIT') AS address_normalized FROM raw_orders
