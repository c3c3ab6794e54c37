-- uses: position_totals
SELECT * EXCLUDE (is_lump) FROM position_totals
