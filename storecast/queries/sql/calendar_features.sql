-- uses: history_panel, date_fields
SELECT store_id, d.* FROM history_panel JOIN date_fields d USING (sale_date)
