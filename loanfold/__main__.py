from loanfold.cli import main

main()
