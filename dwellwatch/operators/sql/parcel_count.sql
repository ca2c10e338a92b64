SELECT count(*) AS n FROM reg
