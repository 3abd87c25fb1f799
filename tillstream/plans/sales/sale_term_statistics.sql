SELECT dt, token, sale_count, sum(f)::BIGINT AS occurrences, day_sales, mean_length, idf FROM sale_tokens GROUP BY ALL
