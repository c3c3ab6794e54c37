-- uses: latest_sheet_rows, changed_rows
SELECT sheet_id, exported_on, 'row ' || min(row_no) || ': invalid ' || arg_min(bad_column, row_no) AS reason
FROM latest_sheet_rows
WHERE bad_column IS NOT NULL
GROUP BY sheet_id, exported_on
UNION ALL
SELECT sheet_id, exported_on, 'row ' || min(row_no) || ': another row changes the same stored trade'
FROM changed_rows JOIN latest_sheet_rows USING (sheet_id, row_no)
WHERE is_stored AND claims > 1
GROUP BY sheet_id, exported_on
