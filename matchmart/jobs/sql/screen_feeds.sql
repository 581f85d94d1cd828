SELECT feed, verdict, count(*) AS n_rows FROM row_verdicts GROUP BY feed, verdict
