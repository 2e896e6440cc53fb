-- The facts whose units are one day's true sales.
FROM ${dated_facts}
WHERE previous_date = full_date - 1 AND previous_counter BETWEEN 1 AND quantity_sold
