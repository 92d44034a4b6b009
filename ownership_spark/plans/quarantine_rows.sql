-- Rows of the export tables that lack the keys statements need, with the first failing reason.
-- Blank means null or empty after stripping the white-space characters listed in the literal below.
WITH c AS (SELECT DISTINCT file_name, line_no, company_number, jurisdiction_code FROM companies),
o AS (SELECT DISTINCT file_name, line_no, company_number, jurisdiction_code, id, officer_type, person_uid FROM officers),
r AS (
  SELECT DISTINCT file_name, line_no, subject_company_number, subject_jurisdiction_code,
         object_company_number, object_jurisdiction_code
  FROM relationships
),
reasons AS (
  SELECT 'companies' AS source, file_name, line_no,
         CASE WHEN coalesce(trim(company_number, '	
                  　'), '') = '' THEN 'missing_company_number'
              WHEN coalesce(trim(jurisdiction_code, '	
                  　'), '') = '' THEN 'missing_jurisdiction' END AS reason
  FROM c
  UNION ALL
  SELECT 'officers', file_name, line_no,
         CASE WHEN coalesce(trim(company_number, '	
                  　'), '') = '' THEN 'missing_company_number'
              WHEN coalesce(trim(jurisdiction_code, '	
                  　'), '') = '' THEN 'missing_jurisdiction'
              WHEN coalesce(trim(id, '	
                  　'), '') = ''
                   AND (coalesce(lower(trim(officer_type, '	
                  　')) = 'company', false)
                        OR coalesce(trim(person_uid, '	
                  　'), '') = '') THEN 'missing_officer_id' END
  FROM o
  UNION ALL
  SELECT 'relationships', file_name, line_no,
         CASE WHEN coalesce(trim(subject_company_number, '	
                  　'), '') = ''
                   OR coalesce(trim(subject_jurisdiction_code, '	
                  　'), '') = '' THEN 'missing_subject'
              WHEN coalesce(trim(object_company_number, '	
                  　'), '') = ''
                   OR coalesce(trim(object_jurisdiction_code, '	
                  　'), '') = '' THEN 'missing_object' END
  FROM r
)
SELECT DISTINCT source, file_name, line_no, reason FROM reasons WHERE reason IS NOT NULL
