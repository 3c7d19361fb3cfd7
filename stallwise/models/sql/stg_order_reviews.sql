SELECT DISTINCT ON (order_id) * EXCLUDE (review_comment_title, review_comment_message)
FROM raw_order_reviews
ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST,
         review_score DESC NULLS LAST, review_creation_date DESC NULLS LAST
