-- How often each recurring frequency bills in a year.
SELECT *
FROM (
    VALUES ('Weekly', 52), ('Bi-weekly', 26), ('Monthly', 12), ('Quarterly', 4), ('Semi-annually', 2), ('Annually', 1)
) f(frequency, per_year)
