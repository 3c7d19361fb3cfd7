SELECT * REPLACE (
    array_to_string(list_transform(string_split(lower(customer_city), ''), lambda letter, place: CASE
        WHEN regexp_matches((' ' || lower(customer_city))[place], '[\s\x0B\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]') THEN upper(letter)
        ELSE letter
    END), '') AS customer_city)
FROM raw_customers
