"""PII detection using weak supervision (Ratner et al., "Data programming", 2016).

* ``kinds`` defines the format of each kind of PII, and ``gazetteers`` lists known values.
* ``labelers`` generates candidate spans and applies pattern, gazetteer and context rules that vote on each.
* ``model`` estimates each rule's reliability from agreement between rules, and trains a span classifier.
* ``detection`` runs the pipeline over a corpus and redacts the detected spans.
"""
