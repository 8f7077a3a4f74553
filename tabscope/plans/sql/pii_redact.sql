-- Masks for e-mail, phone and all five patterns on notes; full_name is unchanged (unknown type).
SELECT row_no, full_name,
       regexp_replace(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}', '***@***.***', 'g') AS email,
       regexp_replace(phone, '(?:\+?\d{1,3}[-.\s]?)?\(?\d{2,4}\)?[-.\s]?\d{3,4}[-.\s]?\d{3,4}', '***-***-****', 'g') AS phone,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(notes,
         '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}', '***@***.***', 'g'),
         '(?:\+?\d{1,3}[-.\s]?)?\(?\d{2,4}\)?[-.\s]?\d{3,4}[-.\s]?\d{3,4}', '***-***-****', 'g'),
         '\b\d{3}-\d{2}-\d{4}\b', '***-**-****', 'g'),
         '\b(?:\d[ -]*?){13,19}\b', '****-****-****-****', 'g'),
         '\b(?:\d{1,3}\.){3}\d{1,3}\b', '***.***.***.***', 'g') AS notes
FROM roster
