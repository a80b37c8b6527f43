$__asin_count_by_month
