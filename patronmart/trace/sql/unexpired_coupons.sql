SELECT customer, kind, expires_dt, coupon, coupon_event_name, s_dt, used FROM wallet
