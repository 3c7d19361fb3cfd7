SELECT * REPLACE (
    array_to_string(list_transform(string_split(lower(seller_city), ''), lambda letter, place: CASE
        WHEN regexp_matches((' ' || lower(seller_city))[place], '[\s\x0B\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]') THEN upper(letter)
        ELSE letter
    END), '') AS seller_city)
FROM raw_sellers
