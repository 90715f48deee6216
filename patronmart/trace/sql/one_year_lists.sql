SELECT customer, COLUMNS('^one_year_') FROM {marts.history_lists}
