-- Sorted distinct panel and test names per subject.
SELECT subject_id, list_sort(list_distinct(list(panel_name))) AS panels,
       list_sort(list_distinct(list(test_name))) AS tests
FROM lab_store GROUP BY subject_id
