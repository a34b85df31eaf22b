-- The lists are the documented values of each attribute.
WITH judged AS (
    SELECT
        'country_code' AS column_name, country_code AS value,
        value IN ('ES', 'US', 'UK', 'DE', 'FR', 'BR', 'MX', 'IT', 'NL', 'PL', 'JP', 'AR', 'TR', 'SE', 'AU')
            AS is_accepted
    FROM raw_students
    UNION ALL
    SELECT 'acquisition_channel', acquisition_channel AS value,
        value IN ('CRM', 'Paid', 'Direct & Brand', 'WoM', 'Other')
    FROM raw_students
    UNION ALL
    SELECT 'persona', persona AS value,
        value IN ('working_professional', 'relocator', 'exam_prepper', 'conversationalist')
    FROM raw_students
    UNION ALL
    SELECT 'first_subject', first_subject AS value,
        value IN ('english', 'spanish', 'french', 'portuguese', 'german', 'italian')
    FROM raw_students
)
SELECT column_name, value, count(*) AS n_students FROM judged WHERE is_accepted IS NOT TRUE GROUP BY ALL
