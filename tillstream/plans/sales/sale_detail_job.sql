SELECT * FROM paired_sales
