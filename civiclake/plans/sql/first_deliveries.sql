SELECT source_name, file_name, min(delivery_no) AS delivery_no FROM landing_lines GROUP BY ALL
