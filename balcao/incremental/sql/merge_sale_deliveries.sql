SELECT * EXCLUDE (data, hora, dia_semana_num, dia_semana) FROM latest_sales
