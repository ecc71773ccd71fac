-- The patterns of the masked identifiers, in the order in which they apply.
SELECT [
    '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}',
    '(?i)(IMEI )\d{9,15}\b',
    '\b\d{4}([ -]?\d{4}){3}\b',
    '(\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b',
    '\b\d{1,3}(\.\d{1,3}){3}\b',
    '(?i)\b(CUS|SUB)-\d+\b'
] AS pattern
