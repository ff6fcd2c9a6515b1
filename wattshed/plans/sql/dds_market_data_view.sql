-- uses: dds_market_data_clean
SELECT * FROM dds_market_data_clean ORDER BY timestamp DESC, trading_zone
