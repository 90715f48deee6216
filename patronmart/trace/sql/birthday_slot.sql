SELECT * EXCLUDE (kind, row_no), kind AS slot FROM {trace.birthday_queue} WHERE row_no = 1
