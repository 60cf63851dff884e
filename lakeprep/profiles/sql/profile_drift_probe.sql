WITH reached AS (
    SELECT DISTINCT object_key, line_no, lower(regexp_replace(node.fullkey, '\[\d+\]', '', 'g')) AS found
    FROM delivered_profiles, json_tree(doc) AS node
    WHERE node.type != 'NULL' AND CAST(node.value AS VARCHAR) != '{}'
), probes AS (
    SELECT keeper, datenum, object_key, line_no, unnest([
        'initContribPct.double', 'stoplightData.outsideAccountHoldings.assetId',
        'stoplightData.companyStockStoplightData.unrestrictedCompanyStockPercent',
        'enrollmentData.enrollmentEvents.lastServiceTierChange', 'accounts']) AS field_path
    FROM delivered_profiles WHERE keeper IS NOT NULL
)
SELECT keeper, datenum, field_path, count(*) AS record_count, count(found) AS carrying_count, count(found) > 0 AS is_present
FROM probes p
LEFT JOIN reached r ON p.object_key = r.object_key AND p.line_no = r.line_no AND found = '$.' || lower(field_path)
GROUP BY ALL
