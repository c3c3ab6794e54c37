FROM {fx_rates}
|> AGGREGATE max(struct(usdnok, nokkrw)) AS rates GROUP BY date AS stored_on
|> EXTEND coalesce(lead(stored_on) OVER (ORDER BY stored_on) - 1, stored_on) AS valid_through
|> SELECT explode(sequence(stored_on, valid_through)) AS date, rates.usdnok, rates.nokkrw
