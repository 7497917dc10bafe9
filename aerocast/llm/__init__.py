"""Operators that prepare text corpora for model training.

Web archives, language identification, deduplication, decontamination, mixing, tokenisation and
sharding, each as Spark jobs over tables of documents. Nothing else in the library depends on this
package.
"""
