-- uses: price_elements
SELECT response_id, item_no::INT AS item_no, fetched_at AS timestamp, area AS trading_zone,
       price AS price_eur_mwh, volume AS volume_mwh, 'nordpool_api' AS source
FROM price_elements
WHERE accepted
