-- uses: changed_rows
SELECT * EXCLUDE (sheet_id, row_no, change_kind, claims)
FROM changed_rows
WHERE sheet_id NOT IN (SELECT sheet_id FROM changed_rows WHERE is_stored AND claims > 1)
