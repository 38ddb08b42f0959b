-- uses: export_load
SELECT export_id::VARCHAR AS book, row_no AS row_seq, * FROM export_load
