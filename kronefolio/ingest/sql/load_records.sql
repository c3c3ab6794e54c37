-- uses: checked_records
SELECT * EXCLUDE (is_valid) FROM checked_records QUALIFY bool_and(is_valid) OVER (PARTITION BY load_id)
