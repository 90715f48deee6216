SELECT customer, COLUMNS('^all_') FROM {marts.history_lists}
