"""Toxicity scoring that is robust to obfuscated spelling.

* ``language_model`` fits a character n-gram model on the words of the corpus.
* ``decoder`` normalises leetspeak, spaced-out and elongated words by Viterbi decoding under that model.
* ``cues`` trains a noisy-OR toxicity classifier on the deobfuscated words of labelled documents.
* ``scoring`` fits both models and scores documents.
"""
