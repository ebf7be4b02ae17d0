SELECT CAST(ordinal AS INT) AS ordinal, column_name, data_type, nulls, non_nulls, first_value FROM (SELECT 1 AS ordinal, 'rec_no' AS column_name, 'bigint' AS data_type, CAST(count(*) - count(rec_no) AS BIGINT) AS nulls, CAST(count(rec_no) AS BIGINT) AS non_nulls, CAST(arg_min(rec_no, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 2 AS ordinal, 'source' AS column_name, 'string' AS data_type, CAST(count(*) - count(source) AS BIGINT) AS nulls, CAST(count(source) AS BIGINT) AS non_nulls, CAST(arg_min(source, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 3 AS ordinal, 'member' AS column_name, 'string' AS data_type, CAST(count(*) - count(member) AS BIGINT) AS nulls, CAST(count(member) AS BIGINT) AS non_nulls, CAST(arg_min(member, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 4 AS ordinal, 'id' AS column_name, 'string' AS data_type, CAST(count(*) - count(id) AS BIGINT) AS nulls, CAST(count(id) AS BIGINT) AS non_nulls, CAST(arg_min(id, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 5 AS ordinal, 'projectID' AS column_name, 'string' AS data_type, CAST(count(*) - count(projectID) AS BIGINT) AS nulls, CAST(count(projectID) AS BIGINT) AS non_nulls, CAST(arg_min(projectID, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 6 AS ordinal, 'acronym' AS column_name, 'string' AS data_type, CAST(count(*) - count(acronym) AS BIGINT) AS nulls, CAST(count(acronym) AS BIGINT) AS non_nulls, CAST(arg_min(acronym, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 7 AS ordinal, 'status' AS column_name, 'string' AS data_type, CAST(count(*) - count(status) AS BIGINT) AS nulls, CAST(count(status) AS BIGINT) AS non_nulls, CAST(arg_min(status, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 8 AS ordinal, 'title' AS column_name, 'string' AS data_type, CAST(count(*) - count(title) AS BIGINT) AS nulls, CAST(count(title) AS BIGINT) AS non_nulls, CAST(arg_min(title, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 9 AS ordinal, 'objective' AS column_name, 'string' AS data_type, CAST(count(*) - count(objective) AS BIGINT) AS nulls, CAST(count(objective) AS BIGINT) AS non_nulls, CAST(arg_min(objective, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 10 AS ordinal, 'startDate' AS column_name, 'string' AS data_type, CAST(count(*) - count(startDate) AS BIGINT) AS nulls, CAST(count(startDate) AS BIGINT) AS non_nulls, CAST(arg_min(startDate, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 11 AS ordinal, 'endDate' AS column_name, 'string' AS data_type, CAST(count(*) - count(endDate) AS BIGINT) AS nulls, CAST(count(endDate) AS BIGINT) AS non_nulls, CAST(arg_min(endDate, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 12 AS ordinal, 'contentUpdateDate' AS column_name, 'string' AS data_type, CAST(count(*) - count(contentUpdateDate) AS BIGINT) AS nulls, CAST(count(contentUpdateDate) AS BIGINT) AS non_nulls, CAST(arg_min(contentUpdateDate, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 13 AS ordinal, 'frameworkProgramme' AS column_name, 'string' AS data_type, CAST(count(*) - count(frameworkProgramme) AS BIGINT) AS nulls, CAST(count(frameworkProgramme) AS BIGINT) AS non_nulls, CAST(arg_min(frameworkProgramme, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 14 AS ordinal, 'programme' AS column_name, 'string' AS data_type, CAST(count(*) - count(programme) AS BIGINT) AS nulls, CAST(count(programme) AS BIGINT) AS non_nulls, CAST(arg_min(programme, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 15 AS ordinal, 'legalBasis' AS column_name, 'string' AS data_type, CAST(count(*) - count(legalBasis) AS BIGINT) AS nulls, CAST(count(legalBasis) AS BIGINT) AS non_nulls, CAST(arg_min(legalBasis, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 16 AS ordinal, 'masterCall' AS column_name, 'string' AS data_type, CAST(count(*) - count(masterCall) AS BIGINT) AS nulls, CAST(count(masterCall) AS BIGINT) AS non_nulls, CAST(arg_min(masterCall, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 17 AS ordinal, 'subCall' AS column_name, 'string' AS data_type, CAST(count(*) - count(subCall) AS BIGINT) AS nulls, CAST(count(subCall) AS BIGINT) AS non_nulls, CAST(arg_min(subCall, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 18 AS ordinal, 'fundingScheme' AS column_name, 'string' AS data_type, CAST(count(*) - count(fundingScheme) AS BIGINT) AS nulls, CAST(count(fundingScheme) AS BIGINT) AS non_nulls, CAST(arg_min(fundingScheme, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 19 AS ordinal, 'ecMaxContribution' AS column_name, 'string' AS data_type, CAST(count(*) - count(ecMaxContribution) AS BIGINT) AS nulls, CAST(count(ecMaxContribution) AS BIGINT) AS non_nulls, CAST(arg_min(ecMaxContribution, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 20 AS ordinal, 'totalCost' AS column_name, 'string' AS data_type, CAST(count(*) - count(totalCost) AS BIGINT) AS nulls, CAST(count(totalCost) AS BIGINT) AS non_nulls, CAST(arg_min(totalCost, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 21 AS ordinal, 'budget' AS column_name, 'string' AS data_type, CAST(count(*) - count(budget) AS BIGINT) AS nulls, CAST(count(budget) AS BIGINT) AS non_nulls, CAST(arg_min(budget, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 22 AS ordinal, 'rcn' AS column_name, 'string' AS data_type, CAST(count(*) - count(rcn) AS BIGINT) AS nulls, CAST(count(rcn) AS BIGINT) AS non_nulls, CAST(arg_min(rcn, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 23 AS ordinal, 'grantDoi' AS column_name, 'string' AS data_type, CAST(count(*) - count(grantDoi) AS BIGINT) AS nulls, CAST(count(grantDoi) AS BIGINT) AS non_nulls, CAST(arg_min(grantDoi, rec_no) AS VARCHAR) AS first_value FROM project_records UNION ALL SELECT 24 AS ordinal, 'doi' AS column_name, 'string' AS data_type, CAST(count(*) - count(doi) AS BIGINT) AS nulls, CAST(count(doi) AS BIGINT) AS non_nulls, CAST(arg_min(doi, rec_no) AS VARCHAR) AS first_value FROM project_records)
