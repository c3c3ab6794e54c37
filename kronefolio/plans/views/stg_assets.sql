FROM {base_assets}
|> EXTEND (SELECT max(struct(date, usdnok, nokkrw)) FROM {fx_rates}) AS newest
|> SET price = decode(currency, 'NOK', price, 'USD', price * newest.usdnok, 'KRW', try_divide(price, newest.nokkrw))
|> SELECT * EXCEPT (currency, updated_at, newest), currency AS original_currency, updated_at
