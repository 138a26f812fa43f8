SELECT * FROM amount_ticks WHERE typeoperation IN ('option_type_B', 'option_type_B_INTERNATIONAL')
