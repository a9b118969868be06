-- uses: declared_tests, data_test_failures
SELECT model, column_name, test,
       failures: if(test IN ('unique', 'accepted_values'),
                    count(row_count), coalesce(sum(row_count), 0))::bigint,
       passed: count(row_count) = 0
FROM declared_tests LEFT JOIN data_test_failures USING (model, column_name, test)
GROUP BY model, column_name, test
