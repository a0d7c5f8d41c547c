"""DataFrame-to-DataFrame operators. They do not depend on storage paths or write output.

Shared DataFrame schemas:

* ``lines``: a corpus, ``(path, text)`` with one row per line of a file.
* ``matrix``: stored counts, ``(term_id, doc_id, freq)``. A term-document pair may have multiple
  rows, and a null ``doc_id`` represents all documents missing from the dictionary.
* ``cells``: a matrix limited to documents in the dictionary, with one row per term-document pair.
* ``vectors``: ``(doc_id, term_ids, weights)``, one sparse unit vector per document.
"""
