-- uses: numbered_rows
SELECT row_no AS id, * EXCLUDE (row_no, id, harvested_at) FROM numbered_rows
