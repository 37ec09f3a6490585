"""SQL equivalent of the ``workbooks`` file inventory. The other queries need a workbook reader."""

RELEASE_FILE_INVENTORY = """
SELECT path, versao, string_split(path, '/')[-1] AS file_name,
    CASE WHEN NOT ends_with(file_name, '.xlsx') THEN 'not_workbook'
        WHEN starts_with(file_name, '~$') THEN 'lock'
        WHEN contains(file_name, 'TERM 64') THEN 'submission'
        WHEN contains(file_name, 'Demais terminologias') THEN 'multi'
        WHEN regexp_matches(file_name, 'TERM [0-9]') THEN 'single'
        ELSE 'unknown' END AS verdict,
    CASE WHEN verdict = 'single' THEN regexp_extract(file_name, 'TERM ([0-9]+)', 1) END AS tabela,
    octet_length(content) AS n_bytes
FROM workbooks
"""
