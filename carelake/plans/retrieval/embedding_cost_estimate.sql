-- uses: report_documents
SELECT document_count: count(*), estimated_tokens: 40 * count(*),
       estimated_cost_usd: 40 * count(*) * 0.02::double / 1000000
FROM report_documents
