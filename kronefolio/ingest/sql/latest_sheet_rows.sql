-- uses: type_transactions
SELECT * FROM type_transactions QUALIFY exported_on = max(exported_on) OVER (PARTITION BY sheet_id)
