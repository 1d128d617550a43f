SELECT row_seq, boro, dba, cuisine_description, zipcode, critical_flag FROM ${cleaned_citations}
