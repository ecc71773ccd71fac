WITH usable AS (
    SELECT request_id, article_id, embedding::DOUBLE[] AS vector
    FROM (FROM support_requests UNION ALL BY NAME FROM knowledge_base)
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT request.request_id, article.article_id, list_cosine_similarity(request.vector, article.vector) AS score
    FROM usable AS request, usable AS article
    WHERE request.request_id IS NOT NULL AND article.article_id IS NOT NULL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, article_id)::INT AS rank,
       article_id, score
FROM scored
QUALIFY rank <= 5
