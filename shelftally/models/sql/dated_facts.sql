-- The facts within the calendar.
FROM ${sales_facts} WHERE full_date IS NOT NULL
