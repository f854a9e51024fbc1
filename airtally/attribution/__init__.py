"""Ad effectiveness: conversion attribution, lift, airing response and channel removal effects."""
