-- uses: received_customers
SELECT customer_id,
       trim(customer_name, ' ') AS customer_name,
       array_to_string(list_transform(string_split(lower(trim(customer_type, ' ')), ' '),
                                      lambda word: upper(word[1]) || word[2:]), ' ') AS customer_type,
       array_to_string(list_transform(string_split(lower(trim(customer_segment, ' ')), ' '),
                                      lambda word: upper(word[1]) || word[2:]), ' ') AS customer_segment,
       trim(country, ' ') AS country,
       trim(state, ' ') AS state,
       trim(city, ' ') AS city,
       region,
       industry,
       sales_rep_id,
       upper(trim(customer_status, ' ')) AS customer_status,
       CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(created_date AS DATE) END AS created_date,
       CASE WHEN regexp_full_match(updated_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(updated_date AS DATE) END AS updated_date,
       feed,
       preference
FROM (SELECT *,
             row_number() OVER (
                 PARTITION BY customer_id
                 ORDER BY feed DESC,
                     customer_name DESC NULLS LAST, customer_type DESC NULLS LAST,
                     customer_segment DESC NULLS LAST, country DESC NULLS LAST,
                     state DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST,
                     industry DESC NULLS LAST, sales_rep_id DESC NULLS LAST,
                     customer_status DESC NULLS LAST, created_date DESC NULLS LAST,
                     updated_date DESC NULLS LAST) AS preference
      FROM received_customers)
