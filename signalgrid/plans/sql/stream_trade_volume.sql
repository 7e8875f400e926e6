-- The hourly volume by side over the whole order table.
{{hourly_trade_volume}}
